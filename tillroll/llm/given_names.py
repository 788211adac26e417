"""Given names by script and gender, by which people are recognised in texts.

Names that are more often words or places, such as Will or Paris, are left out.
"""

KNOWN = {
    ("latin", "f"): """
        Aaliyah Abigail Adele Adriana Agnes Aicha Aisha Alejandra Alexandra Alice Alicia Alina Allison Amanda Amelia Amelie
        Amina Amy Ana Anastasia Andrea Angela Angelika Angelina Anita Anja Anke Ann Anna Anne Annette Antje Antonia Ashley
        Astrid Aurélie Ayesha Ayşe Barbara Beatrice Beatriz Bettina Birgit Brenda Brigitte Camila Camille Carla Carmen Carol
        Carolina Caroline Catalina Catherine Cécile Céline Chantal Charlotte Chiara Chloé Christina Christine Cindy Claire
        Clara Claudia Conchita Corinne Cristina Cynthia Daniela Danielle Deborah Denise Diana Dolores Donna Doris Dorothy
        Edith Eileen Elena Eleanor Elisa Elisabeth Élise Elizabeth Ella Ellen Élodie Elsa Emily Emma Emilia Erika Esther
        Eva Evelyn Fabienne Fatima Fátima Fatma Florence Franziska Françoise Frida Gabriela Gabriele Geneviève Gisela Gloria
        Greta Gudrun Guadalupe Hannah Hanna Heather Heidi Heike Helen Helena Hélène Helga Ilse Inès Inés Ines Inge Ingrid
        Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jeanne Jennifer Jessica Joan Johanna
        Josefina Joyce Juana Judith Julia Juliana Julie Juliette Jutta Karen Karin Karina Katarzyna Katharina Katherine
        Kathleen Katja Katrin Kelly Kerstin Khadija Kimberly Kirsten Lara Larissa Laura Lauren Laurence Layla Lea Léa Leila
        Lena Leonie Leticia Lina Linda Lisa Liv Lorena Louise Lucia Lucía Lucie Lucy Luisa Lydia Madeleine Magdalena Manon
        Manuela Margaret Margarita Margot Maria María Mariam Mariana Marie Marina Marion Marlene Marta Martha Martina Martine
        Mary Maryam Mathilde Megan Meike Melanie Mélanie Melissa Mercedes Mia Michelle Mireille Monica Mónica Monika Monique
        Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Noémie Nora Olga Olivia Pamela Patricia Paula Pauline Petra
        Pilar Priya Rachel Raquel Rebecca Regina Renate Rita Roberta Rocío Rosa Rosario Ruth Sabine Samantha Samira Sandra
        Sara Sarah Sharon Shirley Silke Silvia Simone Sofía Sofia Sonia Sonja Sophia Sophie Stefanie Stephanie Stéphanie
        Susan Susana Susanne Svenja Sylvie Tamara Tanja Tatiana Teresa Theresa Ulrike Ursula Valentina Valeria Valérie
        Vanessa Vera Verónica Veronika Véronique Virginie Ximena Yasmin Yolanda Yvonne Zainab Zoé""",
    ("latin", "m"): """
        Aaron Abdul Abdullah Achim Adam Adrian Adrien Ahmed Ahmad Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre
        Alexis Alfonso Alfred Ali Álvaro Anders Andreas Andrés Andrew Andrzej Angelo Anthony Anton Antoine Antonio Armin Arnaud
        Arthur Arturo Axel Baptiste Benjamin Benoît Bernard Bernd Bernhard Björn Bob Brandon Brian Bruno Carl Carlos Cédric
        César Charles Christian Christoph Christophe Christopher Claude Clemens Cristian Dániel Damien Daniel David Dennis
        Denis Didier Diego Dieter Dirk Dominik Dominique Donald Douglas Edgar Edmund Eduardo Edward Edwin Emil Emilio
        Emmanuel Enrique Eric Erich Erik Ernesto Ernst Esteban Étienne Eugene Fabian Fabien Felipe Felix Félix Fernando
        Florian François Francis Francisco Franck Frank Franz Fred Frédéric Friedrich Gabriel Gary Gaspard Geoffrey George
        Georg Georges Gérard Gerardo Gerald Gerhard Gilles Giovanni Giuseppe Gonzalo Gregory Grégory Guillaume Guillermo Günter
        Günther Gustavo Guy Hamza Hans Harald Harold Harry Hassan Hector Héctor Heinrich Heinz Helmut Henri Henry Herbert
        Hermann Holger Horst Hubert Hugo Hussein Ibrahim Ignacio Ivan Iván Jack Jacob Jacques Jaime Jakob James Jan Jason
        Javier Jean Jeffrey Jens Jérémy Jeremy Jérôme Jesús Jim Joachim Joaquín Joe Joël Johannes John Jonas Jonathan Jordi
        Jörg Jorge José Jose Josef Joseph Joshua Juan Jules Julien Julian Julio Jürgen Justin Kai Karim Karl Keith Kenneth
        Kevin Khaled Klaus Konrad Kurt Lars Laurent Lawrence Leo León Leonardo Leon Lorenzo Louis Luc Lucas Ludovic Ludwig
        Luigi Luis Lukas Mahmoud Manfred Manuel Marc Marcel Marcelo Marco Marcos Marcus Mario Markus Martin Martín Mateo
        Mathieu Mathis Matteo Matthew Matthias Matthieu Maurice Maximilian Mehdi Mehmet Michael Michel Miguel Mike Mohamed
        Mohammad Mohammed Moritz Muhammad Mustafa Nathan Nicholas Nicolas Nicolás Niklas Nils Noah Norbert Olaf Oliver
        Olivier Omar Oscar Óscar Oskar Otto Pablo Pascal Patrice Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Piotr
        Rafael Rainer Rajesh Ralf Ralph Ramón Raphaël Raúl Raymond Reinhard René Ricardo Richard Robert Roberto Rodrigo Roger
        Roland Rolf Roman Romain Ronald Rudolf Rubén Ryan Salvador Samuel Santiago Scott Sebastian Sebastián Sébastien Serge
        Sergio Simon Stefan Stéphane Stephen Steven Steve Sven Sylvain Théo Thibault Thierry Thomas Thorsten Tim Timothy Tobias Tom
        Tomás Torsten Udo Ulrich Uwe Valentin Vicente Victor Víctor Vincent Volker Walter Werner Wilhelm William Wolfgang
        Xavier Yann Yannick Youssef Yusuf Yves Zachary""",
    ("cyrillic", "f"): """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена
        Елизавета Жанна Зинаида Зоя Инна Ирина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья
        Нина Оксана Ольга Полина Раиса Светлана Софья София Тамара Татьяна Ульяна Юлия Яна""",
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артем Борис Вадим Валентин Валерий Василий Виктор Виталий
        Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл
        Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Петр Роман Руслан Семён Сергей Станислав Степан
        Тимур Фёдор Юрий Ярослав""",
}
